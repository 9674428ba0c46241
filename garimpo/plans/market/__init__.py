"""Market size, geographic distribution and trend jobs."""
