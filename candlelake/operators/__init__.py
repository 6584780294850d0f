"""DataFrame-to-DataFrame operators of the kline lake."""
