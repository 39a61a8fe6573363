"""Daily prices: publishing price files, replaying the price topic and analysing closing prices."""
