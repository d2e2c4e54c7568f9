"""Readers and writers for taps, the road map, station vectors, the forecast template and panels."""
