"""Training-data operators: tokens, toxicity, quality, fingerprints, packing, near copies, shards, page text.

Each module holds one operator over a DataFrame; ``queries`` applies them to the tables of a folder.
"""
