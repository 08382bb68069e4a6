from zonecover.cli import main

main()
