"""Preparation of training text for language models: filtering, de-duplication, scanning and packing.

Each module holds one operator as a DataFrame function and, beside it, the job that
applies it to the tables of a folder. Nothing else in the package imports this one.
"""
