"""Item analytics: most viewed, trending and frequently co-purchased items."""
