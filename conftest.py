"""Makes the repository root importable for pytest (the ``bazaarflow`` package)."""
