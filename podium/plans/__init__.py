"""Batch jobs: each reads its tables from an input folder and chains operators."""
