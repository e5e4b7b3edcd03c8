"""Models fitted to the n-gram counts. Only small, fixed-size parameters are collected to the driver."""
