"""Price file provenance: pointer files, the source registry, and download verification."""
