"""Preparing training text for language models: cleaning, de-duplicating,
labelling, counting, mixing and packing documents.

Every operator takes DataFrames and returns one; :mod:`newsflow.llm.jobs`
applies them with production settings to a folder of landed tables.
"""
