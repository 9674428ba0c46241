"""Lead targeting, outreach and sales outcome analysis."""
