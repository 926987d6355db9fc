"""Collection planning: run parameters, completed work and pending work."""
