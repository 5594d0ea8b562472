"""functions of sheetlake."""
