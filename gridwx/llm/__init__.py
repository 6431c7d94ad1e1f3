"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrame to DataFrame that takes column
names. ``queries`` runs each operator over the landed ``documents``, ``pages`` and
``benchmark`` tables with its production parameters.
"""
