"""Jobs: dimension and fact builders, warehouse loads, profiles and analytics."""
