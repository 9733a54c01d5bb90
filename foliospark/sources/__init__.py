"""Source feed readers and table storage on a shared file system."""
