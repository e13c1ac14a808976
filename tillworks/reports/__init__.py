"""Analytical reports, each implemented as a transformation of a data mart."""
