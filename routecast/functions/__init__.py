"""Column expressions for time, units, wind, geometry and solar calculations. All run in the JVM."""
