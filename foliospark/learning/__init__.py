"""MLlib models on the cleaned tables: client segmentation, SIP attrition and question topics."""
