"""Models trained on the contracts, and clients for external language models.

Features are hashed to a fixed dimension, so model size doesn't grow with the data and scoring needs
no shuffle.
"""
