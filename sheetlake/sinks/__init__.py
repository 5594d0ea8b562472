"""sinks of sheetlake."""
