"""Analyses over cleaned DataFrames.  Every function is lazy and triggers no action."""
