"""The fifteen table models, each defined as a function that transforms upstream DataFrames into a DataFrame."""
