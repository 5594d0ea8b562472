"""operators of sheetlake."""
