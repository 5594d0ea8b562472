"""streaming of sheetlake."""
