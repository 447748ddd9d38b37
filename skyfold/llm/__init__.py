"""Operators for preparing training data for language models: near copies,
source mixing, search, toxicity, repeated passages, chat logs, packing, web
archives and personal data. Each module holds one operator and the job that
applies it to a folder of tables."""
