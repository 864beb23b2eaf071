"""E-commerce analyses, implemented as transformations of typed DataFrames."""
