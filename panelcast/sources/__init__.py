"""Readers for delivered extract lines and manifests, and table sinks."""
