import sys

from fleetgauge.cli import main

sys.exit(main())
