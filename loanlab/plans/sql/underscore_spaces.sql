SELECT replace(COLUMNS(*), ' ', '_') FROM fannie_acquisition
