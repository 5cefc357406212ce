"""Spatial joins, implemented as equi-joins on grid cells followed by an exact spatial predicate.

Point DataFrames must have non-null, valid ``latitude`` and ``longitude`` columns in degrees.
"""
