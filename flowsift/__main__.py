import sys

from flowsift.cli import main

sys.exit(main())
