"""sources of sheetlake."""
