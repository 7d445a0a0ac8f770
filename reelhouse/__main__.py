import sys

from reelhouse.cli import main

sys.exit(main())
