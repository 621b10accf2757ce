from awardlake.cli import main

main()
