"""Shared test utilities: small networks, brute-force reference algorithms and assertions."""
