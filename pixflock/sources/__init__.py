"""Readers and writers: image folders, result files, stored models and keyed tables."""
