"""Composed plans: the shared layer chain, serving queries, refresh jobs and
one job per published query."""
