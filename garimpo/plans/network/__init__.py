"""Graph analysis of companies linked by shared partners and ownership."""
