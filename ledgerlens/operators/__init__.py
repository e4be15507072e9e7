"""DataFrame -> DataFrame operators over the exchange's tables."""
