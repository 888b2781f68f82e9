"""Preparation of text corpora for model training: filtering web addresses and
toxic texts, removing copies and repeated passages, finding personal data and
leaked benchmark questions, mixing sources, and writing token and web archives.

Every operator takes and returns DataFrames; ``jobs`` applies each of them to
the tables of one landed folder.
"""
