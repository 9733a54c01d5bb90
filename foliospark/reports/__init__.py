"""Batch-generated reports at the client, advisor, scheme, fund house and firm level."""
