"""Readers for landed inputs: feed records, API page files, lab feeds and report files."""
