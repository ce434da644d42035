"""Sources: the landed tables, the trade topic and the candle store."""
