"""Jobs: read the exports under a root folder, run an analysis, return or write its result."""
