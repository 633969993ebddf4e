"""Training-data preparation: archives, filters, deduplication, decontamination, token counts and packing.

Each module holds one operator with a general interface on DataFrames, and the
job that applies it to whole tables of a folder.
"""
