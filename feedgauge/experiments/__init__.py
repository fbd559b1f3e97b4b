"""A/A and A/B analyses. A unit is a user within one experiment group."""
