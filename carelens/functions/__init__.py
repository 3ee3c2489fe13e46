"""Column builders. Each returns a ``Column`` and runs inside whole-stage codegen."""
