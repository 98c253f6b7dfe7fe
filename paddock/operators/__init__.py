"""Operators over DataFrames: contracts and conforming, profiles and checks, sinks, and the versioned stores."""
