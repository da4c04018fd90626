"""Statistical models fitted per probe, per plot or across the fleet."""
