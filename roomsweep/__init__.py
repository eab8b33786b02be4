"""Plan classroom checks from booking, shift and room tables with Spark."""
