"""Flat reports and the buyers view, which the exports and analyses build on."""
