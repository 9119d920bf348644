"""Small labelled datasets for training when no labelled data is available yet.

All rows are synthetic, generated by rules from a fixed seed. To fit a model to a particular corpus,
supplement or replace them with real labelled rows.
"""
