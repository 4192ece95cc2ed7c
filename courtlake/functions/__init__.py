"""Scalar expressions over ids, seasons, phases, names and loosely typed JSON values."""
