"""Lazy DataFrame plans for the data products: bars, indicators, labels, companies and macro."""
