"""Scalar helper functions, nearly all of them native column expressions evaluated in the JVM."""
