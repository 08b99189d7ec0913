"""Chains of operators over the matrix tables: inputs, jobs, decompositions."""
