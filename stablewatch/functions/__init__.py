"""Column expressions shared by the jobs: ASCII case folding, amount parsing
and decoding of 256-bit words out of hex payloads."""
