SELECT n FROM n
