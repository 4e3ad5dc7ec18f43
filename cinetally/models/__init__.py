"""Models for imputing missing catalog values, clustering and topic modeling."""
