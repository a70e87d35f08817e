"""Reusable table operators: ranking, top-k, sketches, pair counting."""
