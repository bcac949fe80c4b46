"""Reports for planners and modellers, derived from the same records as the published averages."""
