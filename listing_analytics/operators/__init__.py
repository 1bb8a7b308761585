"""DataFrame -> DataFrame operators over listings, text lines and counts."""
