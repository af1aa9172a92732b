"""Reusable DataFrame operators: joins, keys, repairs, profiles and sketches."""
