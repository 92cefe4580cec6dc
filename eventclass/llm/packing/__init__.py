"""Tokenise texts and pack them into fixed-capacity sequences."""
