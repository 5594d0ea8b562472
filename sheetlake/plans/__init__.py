"""plans of sheetlake."""
