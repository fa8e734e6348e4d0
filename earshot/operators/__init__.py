"""Reusable DataFrame-to-DataFrame transformations that do not read or write any paths themselves."""
