"""Column functions shared by the flattening jobs."""
